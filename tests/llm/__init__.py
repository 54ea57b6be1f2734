"""Tests for the corpus operators. All text, credentials and offensive language in the test data are synthetic."""
