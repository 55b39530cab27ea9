"""Organic traffic combined with sales and advertising, and traffic-based listing classification."""
