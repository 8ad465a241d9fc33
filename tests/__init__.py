"""Tests for the library. Set TEST_DATA_DIR to the directory containing the sample datasets."""
