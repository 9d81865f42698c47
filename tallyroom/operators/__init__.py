"""Generic DataFrame transformations that keep the amount of data per task bounded."""
