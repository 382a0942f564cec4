"""Inbound lead processing: CRM ingestion, scoring, routing, account creation and CRM writeback."""
