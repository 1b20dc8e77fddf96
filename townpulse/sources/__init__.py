"""Readers and writers: delivered tables, survey files, workbooks, partner forms, exports."""
