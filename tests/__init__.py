"""Tests for the library. All fleets built by the tests are synthetic."""
