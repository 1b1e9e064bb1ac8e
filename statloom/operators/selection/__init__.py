"""Filter and wrapper methods for feature selection, computed for many training sets at once."""
