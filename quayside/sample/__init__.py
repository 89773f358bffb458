"""Synthetic, referentially consistent shop data of any size, for trying out the warehouse."""
