"""Readers: event tables, text files, CSV, landing folders and topics."""
