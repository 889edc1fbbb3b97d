"""Tests for the corpus operators. All sample texts are synthetic."""
