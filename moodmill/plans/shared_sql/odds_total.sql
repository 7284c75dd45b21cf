list_sum(list_transform(z, lambda logit: exp(logit - list_max(z))))
