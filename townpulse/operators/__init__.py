"""DataFrame-to-DataFrame operators: validation, lakehouse layers, warehouse, measures, spatial and models."""
