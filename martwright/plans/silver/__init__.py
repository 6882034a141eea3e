"""Silver layer: typed, validated tables with one current row per business key."""
