"""Readers and writers for warehouse tables, JSON-lines exports, individual files and stored tables."""
