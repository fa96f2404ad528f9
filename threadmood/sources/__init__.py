"""Readers and writers for stored tables, raw deliveries, CSV reports and versioned outputs."""
