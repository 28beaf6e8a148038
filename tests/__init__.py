"""Test suite for roamledger."""
