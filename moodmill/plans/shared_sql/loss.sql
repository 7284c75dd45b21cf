(ln({{odds_total}}) + list_max(z) - z[gt + 1])
