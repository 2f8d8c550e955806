"""Jobs for generic keyed JSON records: decoding, mapping, routing and aggregation."""
