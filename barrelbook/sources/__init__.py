"""Readers and writers: input tables, workbooks, plain files, HTTP and output tables."""
