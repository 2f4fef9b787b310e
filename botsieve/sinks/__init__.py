"""Output sinks: tables with idempotent batch writes, the console and a key-value store."""
