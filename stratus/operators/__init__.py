"""Generic DataFrame operators; the weather and flight plans compose them."""
