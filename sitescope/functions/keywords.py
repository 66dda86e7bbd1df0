"""Fixed vocabularies of the feature definitions.

These word lists define the model features and must stay exactly as listed.
"""

# Substrings of a venue's ``types`` that make it a food and drink competitor.
COMPETITOR_TYPE_TERMS = (
    "restaurant", "bar", "pub", "cafe", "coffee", "food", "meal_takeaway", "meal_delivery",
    "bakery", "fast_food", "bistro", "diner", "ice_cream", "steakhouse", "pizzeria", "wine",
)
COMPETITOR_TYPE_PATTERN = "(?:" + "|".join(COMPETITOR_TYPE_TERMS) + ")"

# OSM amenity values that make a venue a food and drink competitor.
COMPETITOR_AMENITIES = (
    "restaurant", "fast_food", "cafe", "bar", "pub", "biergarten", "food_court", "ice_cream",
    "coffee_shop", "bbq",
)

# Price level labels and their ordinal code.
PRICE_LEVELS = {
    "PRICE_LEVEL_INEXPENSIVE": 1,
    "PRICE_LEVEL_MODERATE": 2,
    "PRICE_LEVEL_EXPENSIVE": 3,
    "PRICE_LEVEL_VERY_EXPENSIVE": 4,
}

# Cuisine keywords flagged as cuisine_<k> (matched against tokens without generics).
CUISINE_KEYWORDS = (
    "italian", "pizza", "pasta", "japanese", "sushi", "chinese", "thai", "indian", "mexican",
    "burger", "kebab", "bbq", "greek", "turkish", "lebanese", "mediterranean", "french",
    "spanish", "tapas", "seafood", "steak", "vegan", "vegetarian", "bakery", "coffee", "brunch",
)

# Establishment keywords flagged as is_<k> (matched against all tokens).
ESTABLISHMENT_KEYWORDS = (
    "restaurant", "cafe", "bar", "fast_food", "meal_takeaway", "meal_delivery", "bistro", "pub",
    "wine_bar", "coffee_shop", "dessert", "night_club",
)

# Type tokens too generic to say anything about a venue's offer.
GENERIC_TYPE_TOKENS = (
    "restaurant", "food", "point", "point_of_interest", "establishment", "store", "meal",
    "meal_takeaway", "meal_delivery", "delivery", "takeaway", "dine_in", "dine-in", "lodging",
    "place", "service",
)

# Point-of-interest count features: (column, category, radius in metres).
POI_RADIUS_FEATURES = (
    ("parking_300m", "parking", 300.0),
    ("busstop_200m", "bus_stop", 200.0),
    ("stations_600m", "train_station", 600.0),
    ("offices_400m", "office", 400.0),
    ("hotels_400m", "hotel", 400.0),
    ("schools_400m", "school_university", 400.0),
    ("attractions_500m", "tourist_attraction", 500.0),
    ("supermarkets_400m", "supermarket", 400.0),
    ("gyms_400m", "gym", 400.0),
)

# Nearest-POI distance features: (column, category).
NEAREST_POI_FEATURES = (
    ("dist_station_m", "train_station"),
    ("dist_hotel_m", "hotel"),
)
DISTANCE_CAP_M = 5000.0

# Competition settings.
COMP_RADII = (("comp_count_200m", 200.0), ("comp_count_500m", 500.0))
HIGH_RATING = 4.5
RATING_PRIOR_WEIGHT = 4.0
KNN_NEIGHBOURS = 20
CITY_TOP_N = 25

# COVID period bounds (start inclusive at 00:00, end inclusive at 00:00).
COVID_START = "2020-03-01 00:00:00"
COVID_END = "2021-12-31 00:00:00"
