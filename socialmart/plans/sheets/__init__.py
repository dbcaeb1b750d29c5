"""Load, cast and profile the four manually edited sheets of posts and comments."""
