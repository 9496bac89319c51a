"""Jobs for preparing text corpora: scans, filters, deduplication, sharding and tokenisation of whole document tables."""
