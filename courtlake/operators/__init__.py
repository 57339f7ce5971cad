"""Reusable DataFrame -> DataFrame operators that know nothing about basketball."""
