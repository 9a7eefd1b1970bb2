"""Column names shared by the operators."""

USER = "user_id"
ITEM = "item_id"
ITEM_A = "item_a"
ITEM_B = "item_b"
NEIGHBOR = "neighbor_id"
SCORE = "score"
WEIGHT = "weight"
RANK = "rank"
ITEMS = "items"
BASKET_SIZE = "basket_size"
