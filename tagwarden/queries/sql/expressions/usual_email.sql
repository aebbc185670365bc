-- Whether `value` has the usual shape of an address.
regexp_full_match(value, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
