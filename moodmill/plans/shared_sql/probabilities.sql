exp(z[1] - list_max(z)) / {{odds_total}} AS prob_0,
exp(z[2] - list_max(z)) / {{odds_total}} AS prob_1,
exp(z[3] - list_max(z)) / {{odds_total}} AS prob_2
