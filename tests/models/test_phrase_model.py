from lakewright.models.phrase_model import PhraseModel
from tests.support import collect_sorted_rows


def test_generates_json_for_unseen_combinations_of_known_phrases(frame):
    # The notes and answers are synthetic test data.
    examples = [
        ("Swapped the fan.", '[{"Do":"Swap","Part":"Fan"}]'),
        ("swapped a fan tray", '[{"Do":"Swap","Part":"Fan Tray"}]'),
        ("Wiped the fan tray", '[{"Do":"Wipe","Part":"Fan Tray"}]'),
        ("wiped a fan", '[{"Do":"Wipe","Part":"Fan"}]'),
        ("cut off", '[{"Do":'),
        ("", "[]"),
    ]
    model = PhraseModel.fit(
        frame(examples, "notes string, answer string"), "notes", "answer"
    )
    expected = '[{"Do":"Wipe","Part":"Fan Tray"},{"Do":"Swap","Part":"Fan"}]'
    cases = {
        "Wiped fan tray, then swapped fan": expected,
        "": "[]",
        "nothing known": "[]",
        None: "[]",
    }
    notes_df = frame(list(enumerate(cases)), "id int, notes string")
    assert (
        dict(
            collect_sorted_rows(
                model.describe(notes_df, "id", "notes", "json"), "notes", "json"
            )
        )
        == cases
    )
