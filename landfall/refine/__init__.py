"""Transform committed raw rows into typed, flattened or current-state tables for the next layer."""
