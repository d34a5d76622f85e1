"""Input tables: landed reading batches, uploaded CSV exports, the meter registry and sites."""
