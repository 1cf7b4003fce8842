"""Generic DataFrame transformations, independent of the crime record schema."""
