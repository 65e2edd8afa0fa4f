"""Building and maintaining the warehouse: cleaning, the fact table, the batch job and incremental updates."""
