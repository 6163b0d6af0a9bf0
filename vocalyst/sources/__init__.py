"""Readers and writers: stored tables, CSV, survey exports, ticket trees, workbooks, reports, publication."""
