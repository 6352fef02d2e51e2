SELECT *, TIMESTAMPTZ '2025-07-08 13:00:00+00' AS ingestion_timestamp FROM order_extract
