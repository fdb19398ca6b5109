"""Fixed vocabulary of the activity data: event classes, activity types and codes."""

# Event class of activity records on the activity topic.
ACTIVITY_EVENT_CLASS = "org.example.events.types.ActivityEvent"

# Activity types carried by JSON events.
PREVIEWED = "activity.documentlibrary.file-previewed"
LIKED = "activity.documentlibrary.file-liked"
COMMENTED = "activity.comments.comment-created"
UPDATED = "activity.documentlibrary.file-updated"
JOINED = "activity.sites.member-joined"

# Types that express interest in a document: previews, likes and comments.
INTEREST_TYPES = (PREVIEWED, LIKED, COMMENTED)

# Types that train the recommender: likes and comments.
TRAINING_TYPES = (LIKED, COMMENTED)

# Numeric activity codes of the log exports that count as engagement with content.
ENGAGEMENT_CODES = (2, 5, 7, 9, 10, 17, 22, 39, 40)

# Numeric activity codes of the log exports that count as site-level activity.
SITE_CODES = (17, 39, 40)

# Implicit rating per activity type: likes and comments score 10, everything else 0.
DEFAULT_WEIGHTS = {LIKED: 10.0, COMMENTED: 10.0}

# Graded rating per activity type, so that a recommender has signal to learn from.
GRADED_WEIGHTS = {PREVIEWED: 1.0, LIKED: 5.0, COMMENTED: 10.0}

# Header name of the first field of an activity export.
LOG_HEADER_FIRST_FIELD = "date_yyyymmdd"

# Substring that names activity export files.
LOG_NAME_PATTERN = "_activity-"

# Page URL prefixes that carry a document or folder id after them.
DOCUMENT_PAGE_PREFIX = "document-details?nodeRef=workspace%3A%2F%2FSpacesStore%2F"
FOLDER_PAGE_PREFIX = "folder-details?nodeRef=workspace%3A%2F%2FSpacesStore%2F"

# Gazetteer labels that name entities, and the entity type each becomes.
ENTITY_LABELS = {
    "PERSON": "person",
    "LOCATION": "location",
    "ORGANIZATION": "org",
    "MISC": "misc",
}

# Control command that triggers a recommender retrain.
RETRAIN_COMMAND = "buildRecommender"

# Default topic of dashboard messages.
DASHBOARD_TOPIC = "watched.analytics"
