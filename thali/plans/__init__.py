"""Runnable jobs: each reads the raw tables below a source folder and
returns the result of one report or load as a DataFrame."""
