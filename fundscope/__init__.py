"""Spark jobs that recommend crowdfunding campaigns and summarise product reviews.

The package reads the shop's tables (users, stores, products, fundings, tags,
funding links, images, purchases and reviews) and computes, for every user and
every product in one distributed job:

* recommendations: a hybrid of tag-quantity and TF-IDF cosine similarity for
  users with purchase history, and a rating-plus-deadline list for the rest;
* review summaries: the three most central sentences of each product's latest
  positive and negative reviews by TextRank;
* the relations, checks and reports those jobs are built from.

``fundscope.queries`` lists every job as a function of ``(spark, base_dir)``.
"""
