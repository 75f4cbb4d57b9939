"""Tests for text preprocessing. All texts defined in these tests are synthetic."""
