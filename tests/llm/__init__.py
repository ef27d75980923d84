"""Tests for the corpus operators. All texts, addresses, card numbers and insults are synthetic."""
