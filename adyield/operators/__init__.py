"""DataFrame operators over the fact table and the raw upload lines."""
