"""Procurement jobs built from the generic operators: ingest, refine, marts, reports."""
