"""Inputs and outputs: tables, message frames, Avro records, alert JSON and archives."""
