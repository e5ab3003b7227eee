"""DataFrame operators that handle data skew from hot keys, hot timestamps and heavily duplicated rows."""
