"""Restaurants and menus: listings, changes and price history."""
