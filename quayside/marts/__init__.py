"""Data marts: summary tables for sales, merchandising, purchasing and customer care."""
