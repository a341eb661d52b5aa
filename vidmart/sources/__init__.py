"""Readers and writers: landed inputs, payload parsers, stage, lake, warehouse and JDBC."""
