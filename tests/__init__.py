"""Tests for the hearthstat package."""
