SELECT * FROM domain_pairs WHERE shared_subscribers >= 5 AND jaccard >= 0.3
