"""Test suite. Set `TEST_DATA_DIR` to the directory with the input tables for each scale factor."""
