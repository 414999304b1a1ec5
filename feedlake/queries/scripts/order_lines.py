"""Example user-defined functions for feed lines."""


def summarise_add(line):
    """Format an add-order line as ``symbol|side|shares|price``.

    For other lines, return an empty string if they start with "A" and None otherwise.
    """
    fields = line.split(",")
    if fields[0] == "A" and len(fields) >= 8:
        side, shares, symbol, price = fields[4:8]
        return f"{symbol}|{side}|{shares}|{price}"
    return "" if line.startswith("A") else None


def strip_padding(line):
    """Strip leading and trailing spaces from each comma-separated field."""
    return ",".join(field.strip(" ") for field in line.split(","))
