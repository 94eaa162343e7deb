"""Screening pipeline orchestration: stage definitions, publishing and table maintenance."""
