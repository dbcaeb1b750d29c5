"""Analyses of competitors, their audiences and the keyword rules."""
