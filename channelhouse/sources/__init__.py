"""Readers and writers: input tables, the lake, the image store, the warehouse and JDBC."""
