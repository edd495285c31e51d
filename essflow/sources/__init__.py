"""Readers for stored tables and topics."""
