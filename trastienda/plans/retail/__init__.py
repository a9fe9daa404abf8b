"""Retail business logic: SKUs, prices, promotions, staff and purchasing."""
