"""Column -> Column helpers shared by every operator: NA handling, trimming,
amount / integer / date parsing, formats, casing, hashing and lookups."""
