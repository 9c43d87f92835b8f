"""Retail sales: monthly extracts of order lines."""
