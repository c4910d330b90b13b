"""DataFrame operators: day rows and everything computed from them."""
