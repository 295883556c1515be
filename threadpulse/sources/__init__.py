"""Readers and decoders for typed tables, text files and topics."""
