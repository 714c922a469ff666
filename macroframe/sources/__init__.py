"""Scans and sinks: landed feed tables, the stored panel, quarantine tables
and the document-store export."""
