"""Readers with fixed schemas for the warehouse tables, the raw order export and event payloads."""
