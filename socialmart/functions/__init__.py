"""Column expressions: cell conversions, JSON field access and keyword rules."""
