"""Column functions: technique-id extraction, labels, ordered lists, layers."""

from tacticlens.functions.extract import (
    alert_action_label,
    join_list,
    normalize_technique_id,
    technique_from_tag,
    technique_from_ttp,
)
from tacticlens.functions.ordering import newest_first_key, ordered_list

__all__ = [
    "alert_action_label",
    "join_list",
    "newest_first_key",
    "normalize_technique_id",
    "ordered_list",
    "technique_from_tag",
    "technique_from_ttp",
]
