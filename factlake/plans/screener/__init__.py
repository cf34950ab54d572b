"""Serving layer for the stock screener: screens, pickers, charts and peer lists."""
