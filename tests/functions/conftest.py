import pytest


@pytest.fixture
def apply(frame):
    """Evaluate an expression on column ``x`` for each input value."""

    def evaluate(expression, values, data_type="string"):
        return (
            frame([(value,) for value in values], f"x {data_type}")
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return evaluate


@pytest.fixture
def check(apply):
    """Assert that an expression on column ``x`` maps each input in ``cases`` to its expected output."""

    def assert_cases(expression, cases, data_type="string"):
        assert dict(zip(cases, apply(expression, cases, data_type))) == cases

    return assert_cases
