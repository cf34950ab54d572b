"""Peer comparison by industry or by financial similarity."""
