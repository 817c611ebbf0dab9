"""Tests. ``TEST_DATA_DIR`` must name the folder that holds sf0.001, sf0.01 and sf0.1."""
