"""Diagnose and, where possible, repair map data issues that make the hierarchy incomplete or inconsistent."""
